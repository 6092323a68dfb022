"""Entry point for `python -m wardledger.llm`."""

from wardledger.llm.cli import main

if __name__ == "__main__":
    main()
