"""Ready-made manifests."""
