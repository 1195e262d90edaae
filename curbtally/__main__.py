"""Entry point for ``python -m curbtally`` and ``spark-submit``."""

from curbtally.cli import main

if __name__ == "__main__":
    main()
