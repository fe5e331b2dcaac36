"""Entry point for the corpus CLI. Run ``python -m spendloom.llm`` or pass this file to spark-submit."""

from spendloom.llm.cli import main

main()
