"""Input tables, raw feed and lookup parsing, image inventory, managed tables and models."""
