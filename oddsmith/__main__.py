"""Entry point for ``python -m oddsmith`` and ``spark-submit``."""

from oddsmith.cli import main

if __name__ == "__main__":
    main()
