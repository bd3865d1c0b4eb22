"""Entry point for `python -m heliospark` and for `spark-submit`."""

from heliospark.cli import main

if __name__ == "__main__":
    main()
