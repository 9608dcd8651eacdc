"""CLI entry point for ``python -m tideledger`` and ``spark-submit``."""

from tideledger.cli import main

if __name__ == "__main__":
    main()
