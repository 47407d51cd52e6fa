"""Entry point for `python -m takebook` and for spark-submit."""

from takebook.cli import main

if __name__ == "__main__":
    main()
