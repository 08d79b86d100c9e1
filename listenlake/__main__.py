"""Entry point for `python -m listenlake` and for `spark-submit`."""

from listenlake.cli import main

if __name__ == "__main__":
    main()
