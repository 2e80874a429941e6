from hearthplan.cli import main

main()
