"""Generic DataFrame operators shared by every layer."""
