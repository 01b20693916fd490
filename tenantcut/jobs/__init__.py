"""Ready-to-run jobs over a CRM snapshot folder."""
