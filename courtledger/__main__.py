"""CLI entry point. Run `python -m courtledger`, or pass this file to spark-submit."""

from courtledger.cli import main

if __name__ == "__main__":
    main()
