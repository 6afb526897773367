"""CLI entry point for `python -m fieldcost` and spark-submit."""

from fieldcost.cli import main

if __name__ == "__main__":
    main()
