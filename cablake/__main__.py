"""CLI entry point for ``python -m cablake`` and ``spark-submit``."""

from cablake.cli import main

if __name__ == "__main__":
    main()
