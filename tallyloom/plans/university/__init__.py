"""Student outcome analysis over seven university tables that have no integrity constraints."""
