"""Entry point for ``python -m tieflow`` and ``spark-submit``."""

from tieflow.cli import main

if __name__ == "__main__":
    main()
