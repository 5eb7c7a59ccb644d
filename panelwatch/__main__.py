"""Entry point for ``python -m panelwatch`` and for ``spark-submit``."""

from panelwatch.cli import main

if __name__ == "__main__":
    main()
