"""Bronze, Silver and Gold dataset definitions, with their update pipeline and validation."""
