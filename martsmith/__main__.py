"""CLI entry point for ``python -m martsmith`` and ``spark-submit``."""

from martsmith.cli import main

if __name__ == "__main__":
    main()
