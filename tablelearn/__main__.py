"""Entry point for ``python -m tablelearn``."""

from tablelearn.cli import main

if __name__ == "__main__":
    main()
