"""Parse, link and reconcile patient documents from partner hospitals."""
