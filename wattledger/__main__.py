from wattledger.cli import main

main()
