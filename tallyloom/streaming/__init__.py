"""Tables that are updated incrementally from streams, without dropping late-arriving rows."""
