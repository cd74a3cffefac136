"""Entry point for `python -m faremill`."""

from faremill.cli import main

if __name__ == "__main__":
    main()
