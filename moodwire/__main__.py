"""CLI entry point for ``python -m moodwire`` and ``spark-submit``."""

from moodwire.cli import main

if __name__ == "__main__":
    main()
