import sys

from stayrisk.cli import main

sys.exit(main())
