from aerograph.app import main

main()
