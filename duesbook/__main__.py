"""Entry point for ``python -m duesbook`` and ``spark-submit``."""

from duesbook.cli import main

if __name__ == "__main__":
    main()
