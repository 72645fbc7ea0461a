"""CLI entry point: ``python -m patronkit --help``."""

from patronkit.cli import main

if __name__ == "__main__":
    main()
