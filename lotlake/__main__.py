"""CLI entry point for ``python -m lotlake`` and ``spark-submit lotlake/__main__.py``."""

from lotlake.cli.main import main

if __name__ == "__main__":
    main()
