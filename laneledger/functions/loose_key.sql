-- key_text without outer spaces and with ASCII letters in upper case.
translate(trim(key_text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
