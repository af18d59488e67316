"""Run an operator with ``python -m tillhouse.llm``, or pass this file to ``spark-submit``."""

from tillhouse.llm.cli import main

if __name__ == "__main__":
    main()
