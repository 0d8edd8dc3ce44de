"""Entry point for ``python -m factfold`` and ``spark-submit``."""

from factfold.cli import main

if __name__ == "__main__":
    main()
