"""Entry point for ``python -m growthloom`` and ``spark-submit``."""

from growthloom.cli import main

if __name__ == "__main__":
    main()
