"""Quality filtering with per-document metrics and a sequence model for boilerplate detection."""
