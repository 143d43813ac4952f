"""Entry point for `python -m playcut` and `spark-submit`."""

from playcut.cli import main

if __name__ == "__main__":
    main()
