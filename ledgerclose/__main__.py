"""Entry point for ``python -m ledgerclose`` and ``spark-submit``."""

from ledgerclose.cli import main

if __name__ == "__main__":
    main()
