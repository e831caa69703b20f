"""Entry point for ``python -m postmill`` and for ``spark-submit``."""

from postmill.cli import main

if __name__ == "__main__":
    main()
