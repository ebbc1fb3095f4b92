"""CLI entry point for ``python -m sectorlink`` and spark-submit."""

from sectorlink.cli import main

if __name__ == "__main__":
    main()
