"""Entry point for ``python -m rxbeat`` and ``spark-submit``."""

from rxbeat.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
