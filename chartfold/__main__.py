"""Entry point for `python -m chartfold` and for `spark-submit`."""

from chartfold.cli import main

if __name__ == "__main__":
    main()
