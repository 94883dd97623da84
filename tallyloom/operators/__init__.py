"""Generic DataFrame-to-DataFrame operators that do not depend on any particular table."""
