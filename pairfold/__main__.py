"""Entry point for `python -m pairfold` and for spark-submit."""

from pairfold.cli import main

if __name__ == "__main__":
    main()
