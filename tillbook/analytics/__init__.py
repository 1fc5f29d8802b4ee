"""Sales analyses over trusted orders and sales lines."""
