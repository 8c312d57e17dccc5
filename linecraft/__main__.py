import sys

from linecraft.cli import main

sys.exit(main())
