"""CLI entry point for ``python -m parcelmill`` and ``spark-submit``."""

from parcelmill.cli import main

if __name__ == "__main__":
    main()
