"""Entry point for ``python -m userlake`` and ``spark-submit``."""

from userlake.cli import main

if __name__ == "__main__":
    main()
