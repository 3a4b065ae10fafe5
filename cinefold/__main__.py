"""CLI entry point for ``python -m cinefold`` and ``spark-submit``."""

from cinefold.cli import main

if __name__ == "__main__":
    main()
