"""Entry point for ``python -m blotter``. See ``blotter.cli``."""

from blotter.cli import main

if __name__ == "__main__":
    main()
