"""Entry point for ``python -m chatshelf`` and for ``spark-submit``."""

from chatshelf.cli import main

if __name__ == "__main__":
    main()
