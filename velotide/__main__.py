"""Entry point for `python -m velotide` and for `spark-submit`."""

from velotide.cli import main

if __name__ == "__main__":
    main()
