from formline.cli import main

main()
