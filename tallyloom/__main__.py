"""Entry point for `python -m tallyloom` and `spark-submit`."""

from tallyloom.cli import main

main()
