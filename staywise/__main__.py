"""CLI entry point for ``python -m staywise`` and ``spark-submit staywise/__main__.py``."""

from staywise.cli import main

if __name__ == "__main__":
    main()
