"""Entry point for running the corpus queries with `python -m marketlens.llm`."""

from marketlens.llm.cli import main

if __name__ == "__main__":
    main()
