"""Entry point for `python -m studyloom`."""

from studyloom.cli import main

if __name__ == "__main__":
    main()
