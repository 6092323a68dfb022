"""Entry point for `python -m wardledger` and `spark-submit`."""

from wardledger.cli import main

if __name__ == "__main__":
    main()
