"""Entry point for ``python -m somnigrid`` and ``spark-submit``."""

from somnigrid.cli import main

if __name__ == "__main__":
    main()
