"""Manifests and the whole-dataset jobs that apply them."""
