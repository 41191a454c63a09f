"""Run the CLI with ``python -m forgelake``, or pass this file to ``spark-submit``."""

from forgelake.cli import main

if __name__ == "__main__":
    main()
