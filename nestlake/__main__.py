"""Entry point for ``python -m nestlake``."""

from nestlake.cli import main

if __name__ == "__main__":
    main()
