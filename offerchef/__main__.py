import sys

from offerchef.cli import main

if __name__ == "__main__":
    sys.exit(main())
