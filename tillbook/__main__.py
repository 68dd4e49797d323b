"""Command-line entry point: ``python -m tillbook --help``."""

from tillbook.cli import main

if __name__ == "__main__":
    main()
