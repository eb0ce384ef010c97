"""Entry point for ``python -m loadcast`` and for spark-submit."""

from loadcast.cli import main

if __name__ == "__main__":
    main()
