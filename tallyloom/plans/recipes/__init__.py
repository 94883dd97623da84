"""Short queries over a data directory, each answering one question with one operator."""
