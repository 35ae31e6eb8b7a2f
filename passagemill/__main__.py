"""CLI entry point for ``python -m passagemill`` and ``spark-submit``."""

from passagemill.cli import main

if __name__ == "__main__":
    main()
