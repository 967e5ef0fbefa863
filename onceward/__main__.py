"""Entry point for ``python -m onceward`` and ``spark-submit``."""

from onceward.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
