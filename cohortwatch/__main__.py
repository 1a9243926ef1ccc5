"""CLI entry point for `python -m cohortwatch` and `spark-submit`."""

from cohortwatch.cli import main

if __name__ == "__main__":
    main()
