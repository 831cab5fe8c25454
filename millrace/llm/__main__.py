"""Entry point for ``python -m millrace.llm``."""

from millrace.llm.cli import main

if __name__ == "__main__":
    main()
