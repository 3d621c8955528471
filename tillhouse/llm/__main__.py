"""Entry point for running the corpus commands with ``python -m tillhouse.llm`` or ``spark-submit``."""

from tillhouse.llm.cli import main

if __name__ == "__main__":
    main()
