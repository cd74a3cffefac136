"""Entry point for `python -m faremill.llm`."""

from faremill.llm.cli import main

if __name__ == "__main__":
    main()
